"""What Python workers keep between the steps of a corpus pipeline."""

import subprocess
import sys


def test_pipeline_steps_do_not_load_pandas():
    # Each worker would hold it beside the executor for as long as it lives.
    modules = "mixing, packing, quality, repeated_spans, similar_texts"
    code = f"import sys; from tidemark.llm import {modules}; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code]).returncode == 0

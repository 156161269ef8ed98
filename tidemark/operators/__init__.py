"""DataFrame operators: rules, validation, audit, star schema, reports and profiles."""

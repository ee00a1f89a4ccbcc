"""DataFrame operators: trip validation, sessions, shifts, indicators, checks and reports."""

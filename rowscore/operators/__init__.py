"""DataFrame operators: routing, validation, outcomes, run state, streams, text and media."""

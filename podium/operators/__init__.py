"""Schema-agnostic DataFrame operators: transforms, profiles, aggregates, tests."""

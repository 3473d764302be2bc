"""DataFrame operators: corpus building, splitting, features, models, scoring."""

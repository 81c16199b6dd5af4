"""DataFrame operators: rollups, features, detectors, profiles and forecasters."""

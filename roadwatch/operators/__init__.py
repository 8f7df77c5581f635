"""DataFrame -> DataFrame operators the detectors are built from."""

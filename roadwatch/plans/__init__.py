"""The detectors and reports built from the operators, as DataFrame plans."""

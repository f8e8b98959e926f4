"""Plugin interfaces and built-in implementations for classifiers, trainers and face detectors."""

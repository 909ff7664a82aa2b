"""DataFrame-to-DataFrame operators: preparation, profiling, sampling,
augmentation, perturbation, drift detection and classification."""

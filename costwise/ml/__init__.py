"""High-cost conversation classifiers: splits, training, evaluation, scoring."""

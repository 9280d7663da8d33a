"""Training, evaluation and selection of MLlib classifiers for the top-decile label."""

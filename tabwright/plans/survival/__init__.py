"""Passenger survival: features, imputation, classifiers and their evaluation."""

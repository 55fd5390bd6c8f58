"""Iterative algorithms and machine learning models for products, stores and demand."""

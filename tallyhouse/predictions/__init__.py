"""Spark ML models for churn, customer value, segmentation and product demand."""

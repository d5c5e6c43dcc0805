"""Spark pipelines that turn raw pages and downloads into published tables of company fundamentals."""

__version__ = "0.1.0"

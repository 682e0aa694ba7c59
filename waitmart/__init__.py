"""Hospital waiting-list loading, quality control, reporting and risk modelling on Spark."""

__version__ = "0.1.0"

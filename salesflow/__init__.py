"""salesflow: cleaning, joining and analysing a retail chain's daily sales on Spark."""

__version__ = "0.1.0"

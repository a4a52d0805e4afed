"""Operations analytics for a fleet of database servers, on Spark."""

__version__ = "0.1.0"

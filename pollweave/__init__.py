"""Poll aggregation and regional election forecasting on Apache Spark."""

from pollweave.settings import FULL_GRID, Grid, Parameters, Race, ReportStyle, Weighting

__all__ = ["FULL_GRID", "Grid", "Parameters", "Race", "ReportStyle", "Weighting"]

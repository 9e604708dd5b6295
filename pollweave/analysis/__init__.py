"""Poll and forecast analyses: accuracy, sensitivity, pollster behaviour and electoral votes."""

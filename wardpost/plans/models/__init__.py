"""Models trained on the stored tables to rank requests, impute missing values and plan capacity."""

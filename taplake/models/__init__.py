"""Models trained on the catalog to impute missing values and standardize place names."""

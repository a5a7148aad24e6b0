"""Models trained on the cleaned pins to impute missing values and discover topics."""

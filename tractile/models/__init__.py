"""Jobs that train and apply models on filing and housing data."""

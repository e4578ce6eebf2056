"""Models trained on triangle features: classification, outlier detection and structural role clustering."""

"""Models trained on warehouse data: classification, regression and sample clustering."""

"""Risk models: fitting, saving, loading, applying and explaining them."""

"""Training and tuning: MLlib pipelines, batched linear models, random forests and kernel SVMs."""

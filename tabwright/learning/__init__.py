"""Model fitting and tuning. Tree models and neural networks come from MLlib; this layer prepares their input."""

"""Column expressions shared by the models: time, dates, keys and amounts."""

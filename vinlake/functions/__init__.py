"""Column expressions shared by the jobs: keys, price bands and text features."""

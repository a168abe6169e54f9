"""Model training and scoring. Rows stay on the executors; only sums, weights and trees are collected to the driver."""

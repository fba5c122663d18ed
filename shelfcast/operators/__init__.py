"""DataFrame-to-DataFrame operators: cleaning, panel building, lookups,
look-back features, backtest folds, metrics and boosted trees."""

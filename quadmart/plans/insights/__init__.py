"""Analytics beyond the standard reports: revenue, oversight, graphs and approximate metrics."""

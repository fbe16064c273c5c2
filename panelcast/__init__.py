"""panelcast: forecasting weekly counts over a panel of many time series on Spark.

The package turns raw weekly weather feeds and case reports into clean keyed
tables, derives lag, rolling and seasonal features per series, fits and
evaluates linear models and forests, and exports integer forecasts.  Every
step is a DataFrame-to-DataFrame function so Catalyst plans whole jobs.
"""

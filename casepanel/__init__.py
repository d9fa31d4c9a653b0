"""casepanel: a daily country-level case panel and its reports, built on Spark DataFrames.

The library reads eight raw sources (case reports, test counts, a population lookup, country
profiles, yearly economies, life expectancy, religions and three-hourly weather), reconciles their
names and codes, cleans unit-suffixed readings, and joins everything into one wide table per case
day.  Reports, data-quality checks, time-series measures and small statistical models are written
as plain DataFrame transformations so that Spark can plan, partition and scale them.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

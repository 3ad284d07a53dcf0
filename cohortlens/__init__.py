"""cohortlens: customer cohort analytics on Spark.

Loads a brand's sales exports, cleans them, finds each customer's first purchase, groups
customers into cohorts by first-purchase month or first product, and reports revenue, lifetime
value and repeat-purchase rate by months since first purchase.
"""

__version__ = "0.1.0"

"""churnlens: subscription-business analytics on Apache Spark.

Cleans raw CRM, billing and product-usage feeds, derives each customer's lifecycle, scores
account health against the customer's own baseline, builds a star schema and answers the
retention, recurring-revenue, pre-churn and churn-risk questions, with data-quality checks
throughout. Every operator is a DataFrame-to-DataFrame function made of built-in Spark
expressions.
"""

__version__ = "0.1.0"

"""shelfscope: retail basket analytics on Spark.

The package loads grocery transaction, product and household data, profiles
its quality, builds a star schema (four dimensions and a sales fact with
normalized discounts and a rule-based margin estimate) and reports sales,
basket, promotion, store and household measures under any grouping.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions; money stays in exact decimals from load to report.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

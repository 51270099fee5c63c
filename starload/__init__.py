"""starload: a Spark-native loan warehouse loader and analytics library.

It turns raw library-loan feeds (typed-as-text records or raw CSV export
lines) into a validated star schema, keeps an audit trail of every run, and
answers the analytical questions asked of that warehouse.  Every step is a
DataFrame-in, DataFrame-out function so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"

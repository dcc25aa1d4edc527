"""riskspark: credit-risk analytics on Spark.

Profiles transaction tables, rolls transactions up into per-customer recency,
frequency and monetary (RFM) features, derives proxy risk labels, prepares
features (imputation, scaling, one-hot encoding, monotonic binning and weight
of evidence), trains and compares classifiers, and scores customers in batch
or on a stream.  Every job is expressed with DataFrames, Spark ML and
Structured Streaming so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"

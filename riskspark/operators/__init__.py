"""DataFrame operators: customer roll-ups, data checks, profiling, feature
transformers, weight of evidence, segmentation, evaluation, training and
scoring."""

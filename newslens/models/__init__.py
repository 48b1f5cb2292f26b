"""Encoders, classifiers and taggers.

Models are trained with Spark aggregations. A trained model is validated against a size limit and applied to Arrow
batches on the executors. Inference is stateless and needs no shuffle, so it also works on streaming DataFrames.
"""

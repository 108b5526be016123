"""Model training, persistence and scoring on MLlib.

The forecaster maps a standardised 12 x 13 window to the glucose 30 minutes
ahead; the risk classifiers map a feature row to three class probabilities
(hypo, in range, hyper).  Models are saved together with a manifest naming
their features in order, so scoring binds features by name and refuses a
mismatch.
"""

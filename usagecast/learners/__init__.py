"""Small NumPy learners that Spark runs inside grouped tasks, one model per
series or per (series, setting): boosted regression trees, STL and an LSTM.
Spark partitions, shuffles and schedules the work; these functions only fit
one model on the rows of one group."""

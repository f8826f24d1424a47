"""NumPy kernels of the forecasting networks.

Each model takes a batch of windows ``X`` of shape (B, L, F) and returns
predictions of shape (B, output_size). Weights are a dict from tensor name to
array, using the usual layer naming (``gru.weight_ih_l0``, ``fc.bias``, ...),
and a config dict. The kernels run inside Spark tasks on Arrow batches; the
GRU, LSTM and N-BEATS kernels also return gradients for training.
"""

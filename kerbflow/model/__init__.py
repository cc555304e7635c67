"""The forecast model: two LSTM layers per sensor, then three convolutions over the sensor graph."""

"""Loading, inference, training and persistence for text models and classifiers."""

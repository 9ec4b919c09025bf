"""The headline classifier: hashed TF-IDF features and logistic regression."""

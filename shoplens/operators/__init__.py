"""DataFrame-to-DataFrame operators: cleaning, RFM metrics, scoring,
clustering, labelling and reports."""

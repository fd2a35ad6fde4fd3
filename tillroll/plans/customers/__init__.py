"""Customer reports: top customers, segmentation, acquisition, retention and churn."""

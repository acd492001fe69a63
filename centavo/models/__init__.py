"""Models trained on payments: failure risk, user segmentation, volume forecasting and behavioural anomalies."""

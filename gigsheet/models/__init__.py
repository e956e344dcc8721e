"""Machine learning models trained on the captured data.

Each job writes its model artifacts and a one-row ``report`` under ``<output>/<job name>``.
"""

"""Models for incomplete film data: revenue imputation, record linkage and rating prediction."""

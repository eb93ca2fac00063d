"""NumPy and pandas reference implementations of the models, used to verify the Spark jobs."""

import numpy as np
import pandas as pd

from demandcast.operators.features import MODEL_INPUTS


def predict_network_change(model, features_df: pd.DataFrame) -> np.ndarray:
    """Run a saved model's forward pass and return the predicted change for each feature row."""
    scale = np.array([value or 1.0 for value in model["scaler_scale"]])
    z = (
        features_df[list(model["feature_names"])].to_numpy(float) - model["scaler_mean"]
    ) / scale
    hidden1 = np.maximum(0, z @ np.reshape(model["w1"], (z.shape[1], -1)) + model["b1"])
    hidden2 = np.maximum(
        0, hidden1 @ np.reshape(model["w2"], (hidden1.shape[1], -1)) + model["b2"]
    )
    return hidden2 @ model["w3"] + model["b3"]


def fit_reference_ridge(
    train_df: pd.DataFrame, test_df: pd.DataFrame
) -> tuple[np.ndarray, float]:
    """Fit ridge regression by augmented least squares; return the coefficients (intercept first) and test MAE."""
    features_df = train_df[list(MODEL_INPUTS)]
    mean = features_df.mean()
    std = features_df.std(ddof=0)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        scaled_df = (df[list(MODEL_INPUTS)] - mean) / std.where(std >= 1e-9, 1.0)
        return np.column_stack([np.ones(len(df)), scaled_df])

    penalty_rows = np.sqrt(0.01 * len(train_df)) * np.eye(len(MODEL_INPUTS) + 1)[1:]
    targets = np.concatenate([train_df.y_delta, np.zeros(len(MODEL_INPUTS))])
    coefficients = np.linalg.lstsq(
        np.vstack([build_design_matrix(train_df), penalty_rows]), targets
    )[0]
    return (
        coefficients,
        np.abs(build_design_matrix(test_df) @ coefficients - test_df.y_delta).mean(),
    )


def mae(df: pd.DataFrame, prediction_col: str = "y_pred") -> float:
    return (df.y_next - df[prediction_col]).abs().mean()

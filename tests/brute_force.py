"""Reference ridge regression on a dense design matrix, used to validate the model fitted from sufficient statistics."""

import numpy as np

from valuewatch.functions.homes import MODEL_FEATURES

NUMBERS = list(MODEL_FEATURES.numeric)
CATEGORIES = MODEL_FEATURES.categorical


class DenseRidge:
    """Ridge regression solved as ordinary least squares, augmented with one row per penalised weight."""

    def __init__(self, train, alpha=2.0, numbers=NUMBERS):
        self.numbers = numbers
        self.means = train[numbers].mean()
        self.deviations = train[numbers].std(ddof=0).replace(0, 1)
        self.levels = [
            (name, level) for name in CATEGORIES for level in train[name].unique()
        ]
        design = self._design(train)
        penalty = np.sqrt(alpha) * np.eye(design.shape[1])[1:]
        targets = np.concatenate([train.sale_price_yen, np.zeros(len(penalty))])
        self.weights = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]

    def _design(self, df):
        indicators = [
            df[name].isna() if level is None else df[name] == level
            for name, level in self.levels
        ]
        return np.column_stack(
            [
                np.ones(len(df)),
                (df[self.numbers] - self.means) / self.deviations,
                *indicators,
            ]
        )

    def terms(self):
        names = [
            "intercept",
            *self.numbers,
            *(f"{name}={level or ''}" for name, level in self.levels),
        ]
        return dict(zip(names, self.weights))

    def predict(self, df):
        return self._design(df) @ self.weights

    def errors(self, df):
        """Return the mean absolute error (MAE) and root mean squared error (RMSE)."""
        residuals = df.sale_price_yen - self.predict(df)
        return residuals.abs().mean(), np.sqrt((residuals**2).mean())

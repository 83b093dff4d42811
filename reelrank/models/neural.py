"""Neural collaborative filtering: user and movie biases plus a small MLP over both embeddings.

Each vector holds the bias followed by the embedding. Unknown users and movies fall back to the zero
vector, which is also the point that weight decay shrinks every embedding towards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from reelrank.functions.arrays import sum_by_row
from reelrank.functions.ratings import clip_to_scale
from reelrank.models.base import Recommender
from reelrank.models.catalogue import BruteForceSearch, Scorer, rank_catalogue
from reelrank.models.descent import MOVIE, NETWORK, USER, Shard, ShardedRatings
from reelrank.models.pairs import coalesce_to_zero_vector, score_in_batches

HIDDEN_UNITS = (128, 64)
INIT_STDDEV = 0.02
BATCH_SIZE = 128
# Sized so that a batch's hidden activations fit in the CPU cache during catalogue scoring.
MOVIE_BATCH_SIZE = 384
# Adam's first and second moment decay rates (beta1, beta2), and its guard against division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8

Layer = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NeuralParams:
    """``n_factors`` is the embedding dimension; ``dropout`` applies to both hidden layers."""

    n_factors: int = 64
    dropout: float = 0.2
    learning_rate: float = 0.001
    weight_decay: float = 0.00001
    n_epochs: int = 15


@dataclass(frozen=True, eq=False)
class NeuralModel(Recommender):
    """Predictions are clipped to the rating scale; ranking scores are not, to avoid ties at the top."""

    mean: float
    n_factors: int
    network: list[float]
    epochs: list[dict]

    def predict(self, pairs: DataFrame) -> DataFrame:
        layers = _unpack_layers(np.array(self.network), self.n_factors)
        width = self.n_factors + 1

        def score_pairs(users: np.ndarray, movies: np.ndarray) -> np.ndarray:
            # Casting to float32 drops the low-order bits, which vary with a pair's batch position.
            return _forward(layers, users, movies)[0].astype(np.float32)

        offset = score_in_batches(
            score_pairs,
            coalesce_to_zero_vector("user_vector", width),
            coalesce_to_zero_vector("movie_vector", width),
        )
        return self._predicted(pairs, clip_to_scale(self.mean + offset))

    def epoch_losses(self) -> list[float | None]:
        return [epoch["train_loss"] for epoch in self.epochs]

    def _rank(self, users: DataFrame, k: int, seen: DataFrame | None) -> DataFrame:
        mean = self.mean
        layers = _unpack_layers(np.array(self.network, np.float32), self.n_factors)

        def build_search(movies):
            return BruteForceSearch(
                movies, _make_catalogue_scorer(mean, layers, movies)
            )

        values_per_movie = self.n_factors + sum(HIDDEN_UNITS)
        return rank_catalogue(
            users, self.movies, build_search, k, seen, values_per_movie
        )


def fit_neural(
    ratings: ShardedRatings, param_grid: Sequence[NeuralParams]
) -> list[NeuralModel]:
    """Fit one model per parameter set, using Adam on squared error with dropout and weight decay."""
    results = ratings.train([NeuralLearner(params) for params in param_grid])
    return [
        NeuralModel(
            users=weights.vectors(USER, params.n_factors + 1),
            movies=weights.vectors(MOVIE, params.n_factors + 1),
            mean=ratings.mean,
            n_factors=params.n_factors,
            network=weights.network(params.n_factors + 1)
            or _make_zero_network(params.n_factors),
            epochs=weights.epochs,
        )
        for params, weights in zip(param_grid, results)
    ]


def _get_layer_shapes(n_factors: int) -> list[tuple[int, int]]:
    return list(pairwise((2 * n_factors, *HIDDEN_UNITS, 1)))


def _count_network_params(n_factors: int) -> int:
    return sum(
        (fan_in + 1) * fan_out for fan_in, fan_out in _get_layer_shapes(n_factors)
    )


def _make_zero_network(n_factors: int) -> list[float]:
    return [0.0] * _count_network_params(n_factors)


def _unpack_layers(network: np.ndarray, n_factors: int) -> list[Layer]:
    """Return each layer's weights and biases as views of the flat parameter array."""
    layers, start = [], 0
    for fan_in, fan_out in _get_layer_shapes(n_factors):
        block = network[start : start + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def _forward(
    layers: list[Layer],
    users: np.ndarray,
    movies: np.ndarray,
    keep_masks: Sequence = (True, True),
    dropout_scale: float = 1.0,
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return each pair's predicted offset from the mean, the layer inputs and the activation masks.

    An activation mask combines ReLU and dropout: it is ``dropout_scale`` where a hidden unit is
    positive and set in ``keep_masks``, and 0 elsewhere.
    """
    inputs = [np.concatenate([users[:, 1:], movies[:, 1:]], axis=1)]
    masks = []
    for (weights, biases), keep_mask in zip(layers[:-1], keep_masks):
        hidden = inputs[-1] @ weights
        hidden += biases
        masks.append(((hidden > 0) & keep_mask).view(np.uint8).astype(hidden.dtype))
        masks[-1] *= dropout_scale
        inputs.append(np.multiply(hidden, masks[-1], out=hidden))
    weights, biases = layers[-1]
    return (
        inputs[-1] @ weights[:, 0] + biases + users[:, 0] + movies[:, 0],
        inputs,
        masks,
    )


def _backward(
    layers: list[Layer],
    inputs: list[np.ndarray],
    masks: list[np.ndarray],
    output_grad: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate ``output_grad`` and return the gradients of the network and of the vectors.

    The vector gradient has one row per pair for the users, followed by one per pair for the movies.
    """
    network_grads, grad = [], output_grad[:, None]
    for depth in reversed(range(len(layers))):
        network_grads = [
            (inputs[depth].T @ grad).ravel(),
            grad.sum(axis=0),
            *network_grads,
        ]
        grad = grad.dot(layers[depth][0].T)
        if depth > 0:
            grad *= masks[depth - 1]
    embedding_grads = grad.reshape(len(output_grad), 2, -1).swapaxes(0, 1)
    vector_grads = np.empty(
        (2, len(output_grad), embedding_grads.shape[2] + 1), grad.dtype
    )
    vector_grads[..., 0], vector_grads[..., 1:] = output_grad, embedding_grads
    return np.concatenate(network_grads), vector_grads.reshape(2 * len(output_grad), -1)


def _make_catalogue_scorer(
    mean: float, layers: list[Layer], movies: np.ndarray
) -> Scorer:
    """Build a function that scores users against all of ``movies``.

    The first layer is the sum of a user and a movie projection, so the latter is computed only once.
    """
    (w1, b1), (w2, b2), (w3, b3) = layers
    user_weights, movie_weights = np.split(w1, 2)
    movie_projections = movies[:, 1:].astype(np.float32) @ movie_weights + b1
    movie_baselines = mean + b3 + movies[:, 0]

    def score_users(users: np.ndarray) -> np.ndarray:
        scores = np.empty((len(users), len(movies)))
        user_projections = users[:, 1:].astype(np.float32) @ user_weights
        for start in range(0, len(movies), MOVIE_BATCH_SIZE):
            chunk = slice(start, start + MOVIE_BATCH_SIZE)
            projections = movie_projections[chunk]
            # NumPy is much faster on same-shaped arrays than when broadcasting.
            biases = np.tile(b2, (len(projections), 1))
            hidden1, zeros1, hidden2, zeros2 = map(
                np.zeros_like, [projections] * 2 + [biases] * 2
            )
            for row, user_projection in enumerate(user_projections):
                hidden1[:] = user_projection
                np.maximum(
                    np.add(hidden1, projections, out=hidden1), zeros1, out=hidden1
                )
                np.add(np.matmul(hidden1, w2, out=hidden2), biases, out=hidden2)
                scores[row, chunk] = np.maximum(hidden2, zeros2, out=hidden2) @ w3[:, 0]
        scores += users[:, :1]
        scores += movie_baselines
        return scores

    return score_users


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, params: NeuralParams
) -> None:
    """Apply an in-place Adam update to ``state``: the weights and their first and second moments.

    ``gradient`` is overwritten: it and one other buffer hold all intermediate values.
    """
    weights, exp_avg, exp_avg_sq = state
    update = params.weight_decay * weights
    gradient += update
    exp_avg += np.multiply(
        np.subtract(gradient, exp_avg, out=update), 1 - MEAN_DECAY, out=update
    )
    np.square(gradient, out=gradient)
    exp_avg_sq += np.multiply(
        np.subtract(gradient, exp_avg_sq, out=update), 1 - SQUARE_DECAY, out=update
    )
    bias_correction = (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
    np.multiply(exp_avg, params.learning_rate * bias_correction, out=update)
    update /= np.add(np.sqrt(exp_avg_sq, out=gradient), EPSILON, out=gradient)
    weights -= update


class NeuralLearner:
    """Trains on one shard using backpropagation and Adam, in fixed-size mini-batches.

    Each row holds its weights followed by Adam's two moments, which are merged and stored like the
    weights. Updates are sparse: only the embeddings that appear in a batch change.
    """

    def __init__(self, params: NeuralParams):
        self.params = params
        self.n_epochs = params.n_epochs
        self.length = params.n_factors + 1
        self.width = 3 * self.length
        self.network_rows = -(-_count_network_params(params.n_factors) // self.length)

    def initial_spreads(self, side: int, ids: np.ndarray) -> np.ndarray:
        if side != NETWORK:
            return np.pad([INIT_STDDEV] * self.params.n_factors, (1, 2 * self.length))
        stddevs = np.zeros((self.network_rows, self.length))
        for weight_stddevs, _ in _unpack_layers(stddevs.ravel(), self.params.n_factors):
            weight_stddevs[:] = len(weight_stddevs) ** -0.5
        return np.pad(stddevs[ids], [(0, 0), (0, 2 * self.length)])

    def run_epoch(self, shard: Shard, epoch_no: int, rng: np.random.Generator) -> float:
        vectors = shard.vectors.reshape(-1, 3, self.length)
        network = np.stack(np.hsplit(shard.network, 3))
        network_state = network.reshape(3, -1)[
            :, : _count_network_params(self.params.n_factors)
        ]
        layers = _unpack_layers(network_state[0], self.params.n_factors)
        squared_error = 0.0
        # Inverted dropout: scale up the retained units to preserve the expected activation.
        dropout_scale = np.float32(1 / (1 - self.params.dropout))
        batches = list(shard.batches(BATCH_SIZE, rng))
        first_step = (epoch_no - 1) * len(batches) + 1
        for step, (user_rows, movie_rows, targets) in enumerate(batches, first_step):
            users = vectors[user_rows, 0]
            movies = vectors[movie_rows, 0]
            keep_masks = [
                self._survivors(len(targets), n_units, rng) for n_units in HIDDEN_UNITS
            ]
            predictions, inputs, masks = _forward(
                layers, users, movies, keep_masks, dropout_scale
            )
            errors = predictions - targets
            squared_error += float(errors @ errors)

            network_grads, vector_grads = _backward(
                layers, inputs, masks, errors * (2 / len(errors))
            )
            _adam_step(network_state, network_grads, step, self.params)
            rows, row_grads, _ = sum_by_row(
                np.concatenate([user_rows, movie_rows]), vector_grads
            )
            row_state = vectors.take(rows, axis=0).swapaxes(0, 1).copy()
            _adam_step(row_state, row_grads, step, self.params)
            vectors[rows] = row_state.swapaxes(0, 1)
        shard.network[:] = np.hstack(network)
        return squared_error

    def _survivors(
        self, n_rows: int, n_units: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a dropout keep mask. ``n_units`` must be even, as each draw covers two units."""
        draws = rng.integers(
            2**32, size=(n_rows, n_units // 2), dtype=np.uint32
        ).view(np.uint16)
        return draws >= int(2**16 * self.params.dropout)

"""Image preprocessing recipes: output size, normalization, and random augmentations with their parameters."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from fakesift.kernels.tensors import TensorSpec
from fakesift.operators.photos import CHANNEL_DEVIATIONS, CHANNEL_MEANS, MODEL_INPUT

# Training defaults: augmentation probabilities, relative weights of the tone transforms, and parameter ranges.
AUGMENTATION_PROBABILITIES = {
    "crop": 0.3,
    "dropout": 0.2,
    "second_hole": 0.5,
    "colour_jitter": 0.5,
    "tone": 0.7,
    "noise": 0.4,
}
TONE_WEIGHTS = {"equalize": 25, "brightness_contrast": 30, "gamma": 30}
PARAMETER_RANGES = {
    "crop_area": (0.08, 0.2),
    "crop_log_aspect": (math.log(3 / 4), math.log(4 / 3)),
    "hole_side": (0.1, 0.2),
    "jitter_factor": (0.8, 1.2),
    "jitter_hue": (-math.pi, math.pi),
    "clip_limit": (1.0, 4.0),
    "brightness": (-0.1, 0.1),
    "contrast": (-0.1, 0.1),
    "gamma": (0.9, 1.1),
    "noise_variance": (10.0, 50.0),
}
# Upper bounds for the parameters that must be positive.
_PARAMETER_LIMITS = {
    "crop_area": 1,
    "hole_side": 1,
    "clip_limit": math.inf,
    "gamma": math.inf,
    "noise_variance": math.inf,
}


@dataclass(frozen=True)
class Recipe:
    """Settings to resize, randomly augment (crop, dropout, colour jitter, tone, noise) and then normalize a photo.

    Attributes:
        side: side length of the square output, in pixels.
        means, deviations: per-channel normalization statistics, on a scale from 0 to 1.
        chances: independent probabilities, keyed as in :data:`AUGMENTATION_PROBABILITIES`. Omitted steps are disabled.
        tone_weights: relative weights that divide the ``tone`` probability among the :data:`TONE_WEIGHTS` transforms.
        ranges: bounds for uniformly sampled parameters. Omitted entries default to :data:`PARAMETER_RANGES`.
    """

    side: int = MODEL_INPUT.side
    means: tuple[float, float, float] = CHANNEL_MEANS
    deviations: tuple[float, float, float] = CHANNEL_DEVIATIONS
    chances: Mapping[str, float] = field(default_factory=dict)
    tone_weights: Mapping[str, float] = field(default_factory=TONE_WEIGHTS.copy)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def __post_init__(self):
        # Convert lists to tuples so that a recipe compares equal after a JSON round trip.
        object.__setattr__(self, "means", tuple(self.means))
        object.__setattr__(self, "deviations", tuple(self.deviations))
        object.__setattr__(
            self,
            "ranges",
            {
                name: tuple(bounds)
                for name, bounds in {**PARAMETER_RANGES, **self.ranges}.items()
            },
        )
        for provided, allowed in (
            (self.chances, AUGMENTATION_PROBABILITIES),
            (self.tone_weights, TONE_WEIGHTS),
            (self.ranges, PARAMETER_RANGES),
        ):
            if unknown := sorted(set(provided) - set(allowed)):
                raise ValueError(
                    f"a recipe knows {', '.join(allowed)}, but not {', '.join(unknown)}"
                )
        if (
            self.side < 1
            or len(self.means) != 3
            or len(self.deviations) != 3
            or min(self.deviations) <= 0
        ):
            raise ValueError(
                "a recipe needs a positive side, three means and three positive deviations"
            )
        if not all(0 <= probability <= 1 for probability in self.chances.values()):
            raise ValueError("chances must lie between 0 and 1")
        if min(self.tone_weights.values(), default=0) < 0 or not sum(
            self.tone_weights.values()
        ):
            raise ValueError("tone weights must not be negative, nor all zero")
        for name, (low, high) in self.ranges.items():
            if low > high or (
                name in _PARAMETER_LIMITS
                and not 0 < low <= high <= _PARAMETER_LIMITS[name]
            ):
                raise ValueError(f"{name} cannot range from {low} to {high}")

    @property
    def spec(self) -> TensorSpec:
        """The size and normalization settings, without augmentations."""
        return TensorSpec(self.side, self.means, self.deviations)


PLAIN_RECIPE = Recipe()
TRAINING_RECIPE = Recipe(chances=AUGMENTATION_PROBABILITIES)

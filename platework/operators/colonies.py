"""Size and colour features for colony classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.functions import images

# On a 5x5 grid over a crop, the colony fills the center cell and the corner cells show the dish.
GRID_SIZE = 5
CENTER_CELLS = (12,)
CORNER_CELLS = (0, 4, 20, 24)

FEATURES = (
    "width",
    "height",
    "relative_width",
    "relative_height",
    "red",
    "green",
    "blue",
    "red_minus_green",
    "blue_minus_green",
    "red_minus_blue",
    "red_minus_dish",
    "green_minus_dish",
    "blue_minus_dish",
)


def with_features(crops: DataFrame) -> DataFrame:
    """Replace ``content`` in the output of ``crop_rows`` with the non-null ``FEATURES`` columns."""
    stats = F.col("measures")
    dish_rgb = {
        name: images.mean_colour(stats, name, CORNER_CELLS)
        for name in images.GREY_WEIGHTS
    }
    # The center cell can be empty if the crop is only a few pixels wide. The last corner cell never is.
    colony_rgb = {
        name: F.coalesce(images.mean_colour(stats, name, CENTER_CELLS), dish_rgb[name])
        for name in dish_rgb
    }
    relative_features = {
        "relative_width": F.col("width") / F.col("img_w"),
        "relative_height": F.col("height") / F.col("img_h"),
        "red_minus_green": colony_rgb["red"] - colony_rgb["green"],
        "blue_minus_green": colony_rgb["blue"] - colony_rgb["green"],
        "red_minus_blue": colony_rgb["red"] - colony_rgb["blue"],
        **{
            f"{name}_minus_dish": colony_rgb[name] - dish_rgb[name] for name in dish_rgb
        },
    }
    crops_with_stats = crops.withColumn(
        "measures", images.compute_image_stats(F.col("content"), GRID_SIZE)
    )
    return crops_with_stats.withColumns(colony_rgb | relative_features).drop(
        "content", "measures"
    )

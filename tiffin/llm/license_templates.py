"""Text templates used to detect common licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)

# SPDX identifier, name and version of each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Abbreviation and name of each Creative Commons license.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# (license, family, text): a family groups similarly worded licenses; the text is a standard notice or grant clause.
TEMPLATES = (
    ("Proprietary", "Proprietary", "All rights reserved."),
    ("MIT", "MIT", "Released under the MIT License."),
    ("MIT", "MIT", "Licensed under the MIT License."),
    ("MIT", "MIT", "Distributed under the MIT License."),
    (
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Apache",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform",
    ),
    ("BSD", "BSD", _BSD_GRANT),
    (
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    *(
        (spdx, "GNU", f"licensed under the {name}, version {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        (spdx, "GNU", _GNU_HEADER.format(name=name, version=version))
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{terms}-4.0", "CC", f"Licensed under CC {terms} 4.0")
        for terms, _ in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        (f"CC-{terms}-4.0", "CC", f"Creative Commons {name} 4.0 International")
        for terms, name in _CREATIVE_COMMONS_LICENSES
    ),
)


def create_templates_df(spark: SparkSession) -> DataFrame:
    """Return ``TEMPLATES`` as a DataFrame with ``license``, ``family`` and ``text`` columns."""
    rows = [
        F.struct(
            F.lit(spdx).alias("license"),
            F.lit(family).alias("family"),
            F.lit(text).alias("text"),
        )
        for spdx, family, text in TEMPLATES
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))

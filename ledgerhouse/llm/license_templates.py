"""Text templates used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text template that identifies a license.

    A match must contain all ``key_phrases``, which are parts of ``text``, word for word; the rest
    may be reworded. A template without key phrases must match in full.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The names of the three most common license families.
FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# The standard notices and opening clauses of widely used public licenses.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
        ("apache", "in compliance with"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU GPL as published by the Free Software Foundation",
        ("free software", "gnu gpl"),
    ),
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Machine-readable tags, matched on the first word of the SPDX identifier.
SPDX_TAGS = tuple(
    Template(label, f"SPDX-License-Identifier: {label}")
    for label in (
        "mit",
        "apache",
        "gpl",
        "lgpl",
        "agpl",
        "bsd",
        "isc",
        "mpl",
        "epl",
        "unlicense",
    )
)

TEMPLATES = (*FAMILY_NAMES, *NOTICES, *SPDX_TAGS)

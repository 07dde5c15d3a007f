"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and the text that identifies it.

    A ``phrase`` template must match word for word. Other templates allow some word substitutions,
    insertions and deletions, except in the ``decisive`` parts that distinguish similar licenses.
    """

    label: str
    text: str
    phrase: bool = False
    decisive: tuple[str, ...] = ()


PHRASES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
)

# Names and standard notices of widely used licenses.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        decisive=("the Apache License",),
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "gpl-2",
        "GNU General Public License, version 2",
        decisive=("GNU General Public", "License, version 2"),
    ),
    Template(
        "gpl-3",
        "GNU General Public License, version 3",
        decisive=("GNU General Public", "License, version 3"),
    ),
    Template(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        decisive=("GNU General Public", "version 2 of"),
    ),
    Template(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        decisive=("GNU General Public", "version 3 of"),
    ),
    Template(
        "lgpl", "GNU Lesser General Public License", decisive=("Lesser General Public",)
    ),
    Template(
        "agpl", "GNU Affero General Public License", decisive=("Affero General Public",)
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        decisive=("Mozilla Public License",),
    ),
    Template(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        decisive=("Attribution 4.0",),
    ),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = PHRASES + NOTICES

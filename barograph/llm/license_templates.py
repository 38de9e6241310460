"""Notice templates for common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Common wordings and the opening of each standard notice, keyed by SPDX identifier where one exists.
_NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD License",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "MIT": [
        "Licensed under the MIT License",
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "all-rights-reserved": ["All rights reserved"],
}

COMMON_TEMPLATES = tuple(
    Template(name, text) for name, texts in _NOTICES.items() for text in texts
)

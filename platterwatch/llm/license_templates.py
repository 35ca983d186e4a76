"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Notice text that identifies a ``license``. Versions and variants with similar wording share a ``family``."""

    license: str
    family: str
    text: str


# The GNU and Creative Commons licenses, by SPDX identifier and by the names used in their notices.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_NOTICES = (
    "licensed under the GNU {name} Public License, version {version}",
    "under the terms of the GNU {name} Public License as published by the Free Software Foundation, "
    "either version {version} of the License",
)
_CC_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_NOTICES = (
    "licensed under CC {terms} 4.0",
    "licensed under a Creative Commons {name} 4.0 International License",
)

# Standard notices and opening sentences of public licenses.
COMMON_TEMPLATES = (
    LicenseTemplate(
        "Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseTemplate("MIT", "MIT", "Released under the MIT License"),
    LicenseTemplate("MIT", "MIT", "Licensed under the MIT License"),
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
    *(
        LicenseTemplate(identifier, "GNU", notice.format(name=name, version=version))
        for identifier, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"CC-{terms}-4.0", "CC", notice.format(terms=terms, name=name))
        for terms, name in _CC_LICENSES
        for notice in _CC_NOTICES
    ),
)

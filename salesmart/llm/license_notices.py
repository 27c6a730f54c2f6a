"""Standard wording of common license notices."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice text for a ``license``. Only the best overlapping match per ``family`` is kept."""

    license: str
    text: str
    family: str | None = None


_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CONDITION = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

STANDARD_NOTICES = (
    Notice("Proprietary", "All rights reserved."),
    Notice("MIT", "under the MIT License"),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Notice("BSD-2-Clause", _BSD_CONDITIONS, "BSD"),
    Notice("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}", "BSD"),
    Notice("Apache-2.0", "under the Apache License, Version 2.0"),
    Notice("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Notice("CC0-1.0", "CC0 1.0 Universal"),
    *(
        Notice(license_id, template.format(name=name, version=version), "GNU")
        for license_id, (name, version) in _GNU_LICENSES.items()
        for template in ("GNU {name}, version {version}", _GNU_GRANT)
    ),
    *(
        Notice(f"CC-{code}-4.0", text)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for text in (f"CC {code} 4.0", f"Creative Commons {terms} 4.0")
    ),
)

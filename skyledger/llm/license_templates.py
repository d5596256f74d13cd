"""License name and notice templates used by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a license.

    A template with key phrases is a notice, which is fuzzy-matched but requires every key phrase.
    A template without key phrases is a name, which must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)


def _build_gnu_notice(label: str, name: str) -> Template:
    return Template(
        label,
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation",
        (name,),
    )


# Creative Commons license terms, keyed by abbreviation.
_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}


def _build_creative_commons_notices(code: str) -> tuple[Template, Template]:
    name = "-".join(_CC_TERMS[term] for term in code.split("-"))
    full_notice = f"This work is licensed under a Creative Commons {name} 4.0 International License"
    return (
        Template(f"cc-{code}", full_notice, (f"Creative Commons {name} 4.0",)),
        Template(f"cc-{code}", f"Licensed under CC {code} 4.0", (f"CC {code} 4.0",)),
    )


# The opening words of each standard notice, quoted from the license itself.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
        ("Apache", "except in compliance"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    _build_gnu_notice("gpl", "GNU General Public License"),
    _build_gnu_notice("lgpl", "GNU Lesser General Public License"),
    _build_gnu_notice("agpl", "GNU Affero General Public License"),
    *(
        notice
        for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for notice in _build_creative_commons_notices(code)
    ),
)

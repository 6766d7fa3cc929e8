"""Sensor network constants and default settings for the alarm jobs."""

# Application ids and the positioning message type, as sent by the gateways.
DOOR_APP = "A1515692148049"
INFRARED_APP = "A1515692177429"
POSITION_APP = "A1515692508126"
POSITION_TYPE = "定位"

# Home sensor types: magnetic door sensor and infrared detector.
DOOR = "mc"
INFRARED = "hw"

# Flag values in the card list.
OLDER_PERSON = 0
OTHER_PERSON = 1

# Flag values in the positioning sensor list.
INSIDE = 0
OUTSIDE = 1

# Values that consumers of the alarm feed expect.
REGION_EVENT = 1
PRESENCE_EVENT = 2
ENTER = "Enter"
LEAVE = "Leave"
UNKNOWN_RESIDENT = "tbd"

# All durations are in whole seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

LIVE_TIMEOUT = 10
CARE_TIMEOUT = DAY
ALARM_INTERVAL = 3
REGION_INTERVAL = MINUTE
LOCAL_UTC_OFFSET = 8 * HOUR

# Period at the end of the archive that is held out from training for model evaluation.
HOLDOUT_DURATION = 4 * DAY

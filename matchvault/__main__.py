from matchvault.cli import main

main()
